"""Exceptions raised for missing or invalid job inputs."""


class MissingInput(FileNotFoundError):
    """A required input table, file or upstream stage is missing or partially written."""


class InvalidInput(ValueError):
    """An input is present but cannot be used."""


class NoReadableFilesError(InvalidInput):
    """None of the delivered station files can be read."""
