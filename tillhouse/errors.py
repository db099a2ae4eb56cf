"""Exceptions caused by a single date's data, as opposed to bugs or cluster failures."""

import logging
from collections.abc import Callable
from typing import TypeVar

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


class DataError(Exception):
    """A date's data cannot be processed in its current state. Other dates are unaffected."""


class SnapshotNotFound(DataError):
    """The snapshot does not exist or was only partially written."""


class IncompletePull(DataError):
    """The source returned an incomplete collection, so nothing was ingested."""

    def __init__(self, message: str, received: dict[str, int]):
        super().__init__(message)
        self.received = received


class BadRecords(DataError):
    """Some bronze records cannot be refined, so no silver table was written."""

    def __init__(self, message: str, records: dict[str, int], bad: dict[str, int]):
        super().__init__(message)
        self.records = records
        self.bad = bad


class ConstraintViolation(DataError):
    """A silver snapshot violates a warehouse constraint, so nothing was loaded."""


class UnfinishedLoad(DataError):
    """Another date's load was interrupted and must be completed before this one."""


class ErasureIncomplete(DataError):
    """Read-back verification found that a store still contains an erased customer's data."""


def outcome_of(step: Callable[..., Result], *arguments) -> Result | DataError:
    """Run one date's step, logging and returning any ``DataError`` so other dates can continue."""
    try:
        return step(*arguments)
    except DataError as error:
        logger.warning("Skipped %s", error)
        return error
