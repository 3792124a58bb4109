"""Errors that fail a job. Invalid rows never raise; they are quarantined with a reason."""


class FeedError(Exception):
    """Base class for errors raised by this package."""


class EmptyInputError(FeedError):
    """An input directory has no files or no rows to load."""


class MalformedFileError(FeedError):
    """An entire file is unusable, such as a truncated document or an undated extract."""


class ControlSheetError(FeedError):
    """A control sheet is missing, is too large or references something that does not exist."""


class VersionExistsError(FeedError):
    """A write-once version has already been published."""


class DeliveryError(FeedError):
    """A remote service did not acknowledge some rows. Rerunning the job resends only those rows."""
