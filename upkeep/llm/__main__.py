"""CLI entry point for the text jobs: `python -m upkeep.llm JOB --input FOLDER --output FOLDER`."""

from upkeep.cli import main
from upkeep.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="python -m upkeep.llm")
