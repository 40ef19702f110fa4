"""Entry point for `python -m fleetlake` and spark-submit."""

import sys

from fleetlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
