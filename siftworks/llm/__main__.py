"""Entry point for ``python -m siftworks.llm``, which exposes the corpus jobs as subcommands."""

import sys

from siftworks.cli import main
from siftworks.llm.jobs import JOBS

sys.exit(main(jobs={job.__name__: job for job in JOBS}))
