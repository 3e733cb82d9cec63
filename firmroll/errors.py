"""Exceptions raised by firmroll jobs."""


class FirmrollError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(FirmrollError):
    """A required setting is missing or invalid."""


class DictionaryError(FirmrollError):
    """A term dictionary is missing, is not valid JSON or has no usable rule."""


class SourceError(FirmrollError):
    """An input table is missing, lacks a column or contains a value of the wrong type."""


class EmptyLoadError(FirmrollError):
    """A load contains no companies, so publishing it would delete every stored contact."""


class SlotStateError(FirmrollError):
    """The metadata rows do not specify exactly one live slot and one standby slot."""


class WriteConflictError(FirmrollError):
    """A concurrent writer made a conflicting change to the target."""


class AlreadyMergedError(WriteConflictError):
    """A previous attempt already merged the staged data, so no further action is needed."""
