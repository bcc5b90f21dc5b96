"""Run a corpus job: `python -m foldwise.llm JOB --input FOLDER --output FOLDER [options]`."""

from foldwise.cli import main
from foldwise.llm import jobs

if __name__ == "__main__":
    main(catalogue=jobs)
