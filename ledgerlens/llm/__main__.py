from ledgerlens.cli import main
from ledgerlens.llm import jobs
from ledgerlens.plans import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
