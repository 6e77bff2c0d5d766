"""Command-line entry point for the corpus jobs: ``python -m freshet.llm JOB FOLDER``."""

import sys

from freshet.cli import main
from freshet.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
