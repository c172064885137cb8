"""CLI entry point for `python -m smeltwork` and `spark-submit`."""

import sys

from smeltwork.cli import main

if __name__ == "__main__":
    sys.exit(main())
