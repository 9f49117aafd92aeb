"""CLI entry point for `python -m amberline` and `spark-submit`."""

import sys

from amberline.cli import main

if __name__ == "__main__":
    sys.exit(main())
