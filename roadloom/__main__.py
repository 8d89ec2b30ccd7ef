"""Entry point for `python -m roadloom` and `spark-submit`."""

import sys

from roadloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
