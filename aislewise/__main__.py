"""Run `python -m aislewise --help` for the list of jobs."""

import sys

from aislewise.cli import main

sys.exit(main())
