"""CLI entry point for ``python -m stationlake`` and ``spark-submit stationlake/__main__.py``."""

import sys

from stationlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
