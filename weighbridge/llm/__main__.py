"""Run a corpus query from the command line: ``python -m weighbridge.llm JOB DATA_DIR``."""

from weighbridge.cli import discover_jobs, main
from weighbridge.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs([queries]))
