"""Run a training-data job from the command line: ``python -m skillmill.llm JOB DATA``."""

import sys

from skillmill.cli import discover_jobs, main
from skillmill.llm import jobs

if __name__ == "__main__":
    sys.exit(main(offered=discover_jobs(jobs)))
