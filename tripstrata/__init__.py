"""Layered loading and analysis of monthly taxi trip files on Spark."""

from tripstrata.plans.extract import run_extract
from tripstrata.plans.load import roll_back, run_load, run_reload
from tripstrata.plans.queue import run_queue
from tripstrata.plans.review import run_review
from tripstrata.plans.setup import run_setup
from tripstrata.plans.transform import run_quarantine, run_transform
from tripstrata.plans.trusted import refresh_trusted, run_trusted
from tripstrata.services import GREEN, YELLOW, Service
from tripstrata.session import session_builder
from tripstrata.sources.lake import Lake
from tripstrata.sources.landing import MonthlyFiles

__version__ = "0.2.0"

__all__ = [
    "GREEN",
    "YELLOW",
    "Lake",
    "MonthlyFiles",
    "Service",
    "refresh_trusted",
    "roll_back",
    "run_extract",
    "run_load",
    "run_quarantine",
    "run_queue",
    "run_reload",
    "run_review",
    "run_setup",
    "run_transform",
    "run_trusted",
    "session_builder",
]
