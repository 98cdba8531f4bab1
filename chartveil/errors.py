"""Exceptions raised when a job cannot proceed."""


class ChartveilError(Exception):
    """Base class for all errors explicitly raised by the library."""


class ConfigurationError(ChartveilError):
    """The session configuration or arguments don't allow the job to run safely."""


class ExtractError(ChartveilError):
    """The source extract is missing a table or column, or violates a constraint jobs rely on."""


class CrosswalkError(ChartveilError):
    """New pseudonyms do not map one-to-one to their source ids and were not written."""


class TargetError(ChartveilError):
    """The target already contains tables that this job must not overwrite or resume from."""
