"""Spark ETL that turns wholesale price lists and limited-time offer sheets into price history, catalog and savings."""

from pricebook.book import Pricebook, RunStopped
from pricebook.session import build_session
from pricebook.sources.database import Database

__all__ = ["Database", "Pricebook", "RunStopped", "build_session"]
