"""Run a corpus job from the command line."""

from riskframe import cli
from riskframe.llm import jobs

cli.main(jobs=cli.get_module_jobs(jobs))
