"""CLI entry point for `python -m shelfshift.llm` and `spark-submit`."""

import sys

from shelfshift.llm.cli import main

sys.exit(main())
