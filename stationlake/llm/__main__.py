"""Entry point for the training-data CLI: ``python -m stationlake.llm``."""

from stationlake.llm.cli import main

if __name__ == "__main__":
    main()
