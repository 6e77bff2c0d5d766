"""Run a job with ``python -m freshet``, or with ``spark-submit`` on this file."""

import sys

from freshet.cli import main

sys.exit(main())
