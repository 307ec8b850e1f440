"""Run a corpus job from the command line: ``python -m modelyard.llm JOB DATA_DIR OUTPUT_DIR``."""

from modelyard.__main__ import collect_jobs, main
from modelyard.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
