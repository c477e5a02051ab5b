"""``python -m rowferry.llm JOB --data FOLDER --save FOLDER``"""

from rowferry.llm.command import run_command
from rowferry.llm.queries import JOBS

if __name__ == "__main__":
    run_command(JOBS)
