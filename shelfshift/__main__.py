"""CLI entry point for `python -m shelfshift` and `spark-submit`."""

import sys

from shelfshift.cli import main

sys.exit(main())
