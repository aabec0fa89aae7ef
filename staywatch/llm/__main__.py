from staywatch.cli import find_module_jobs, main
from staywatch.llm import jobs

if __name__ == "__main__":
    main(jobs=find_module_jobs(jobs))
