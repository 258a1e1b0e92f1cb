"""Run a corpus job from the command line: `python -m tallyhouse.llm --help`."""

from tallyhouse import cli
from tallyhouse.llm import jobs

if __name__ == "__main__":
    cli.main(
        offered={
            name: job
            for name, job in cli.find_jobs_in_modules([jobs]).items()
            if job is not jobs.read_table
        }
    )
