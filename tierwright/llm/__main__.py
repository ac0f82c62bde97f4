"""The corpus jobs on the command line: ``python -m tierwright.llm --help``."""

import inspect

from tierwright.cli import main
from tierwright.llm import queries

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}

if __name__ == "__main__":
    main(jobs=JOBS)
