"""Models trained on fleet data for cases where rule-based logic is insufficient."""
