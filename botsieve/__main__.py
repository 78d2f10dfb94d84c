"""Entry point for ``python -m botsieve`` and ``spark-submit``."""

from botsieve.cli import main

if __name__ == "__main__":
    main()
