"""Entry point for ``python -m tallyhouse.llm``, with one subcommand per corpus report."""

from tallyhouse.cli import main
from tallyhouse.jobs.index import get_module_jobs
from tallyhouse.llm import jobs

main(commands=get_module_jobs(jobs))
