"""CLI entry point: ``python -m tablewright.llm JOB DATA_DIR [options]``. Lists the jobs when run without arguments."""

from tablewright.__main__ import main
from tablewright.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
