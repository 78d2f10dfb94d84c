"""Command-line entry point for the corpus jobs: ``python -m botsieve.llm JOB``."""

from botsieve.cli import main
from botsieve.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
