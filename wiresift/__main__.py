"""Run a job: ``python -m wiresift JOB --help``."""

from wiresift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
