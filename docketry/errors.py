"""Errors that the person running a job can put right. The command line shows them without a traceback."""


class UsageError(Exception):
    """A job cannot run as it was called."""


class MissingInputError(UsageError, FileNotFoundError):
    """An input does not exist or holds nothing to work on."""


class OutputConflictError(UsageError, FileExistsError):
    """An output path holds something that a job must not replace."""


class InvalidConfigError(UsageError, ValueError):
    """A parameter or a setting of the session has a value that cannot work."""
