"""CLI entry point for `python -m stockloom` and spark-submit."""

import sys

from stockloom.cli import main

sys.exit(main())
