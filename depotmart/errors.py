"""Exceptions for job failures caused by invalid input rather than by the cluster."""

from collections.abc import Mapping, Sequence


class DepotMartError(Exception):
    """Base class for all exceptions raised by this package."""


class SettingError(DepotMartError, ValueError):
    """A setting is missing or out of range."""


class EmptyInputError(DepotMartError):
    """The input is empty, so the job aborts rather than overwrite its tables with no rows."""


class MissingColumnsError(DepotMartError):
    """The input is missing required columns; ``columns`` lists all of them."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"missing required columns: {', '.join(columns)}")
        self.columns = list(columns)


class MalformedCsvError(DepotMartError):
    """A CSV file has malformed quoting, so its record boundaries cannot be determined."""


class PendingMergeError(DepotMartError):
    """A table was read after a merge was interrupted between its two phases."""


class ChecksFailedError(DepotMartError):
    """Data quality checks failed; ``report`` has each check's violation count, including zeros."""

    def __init__(self, report: Mapping[str, int]):
        failed_checks = ", ".join(
            f"{check}={count}" for check, count in report.items() if count
        )
        super().__init__(f"checks failed, nothing was published: {failed_checks}")
        self.report = dict(report)


class PublishError(DepotMartError):
    """A load failed between table writes; ``unwritten`` lists the tables not yet written."""

    def __init__(self, unwritten: Sequence[str]):
        super().__init__(f"load stopped, run it again to write: {', '.join(unwritten)}")
        self.unwritten = list(unwritten)
