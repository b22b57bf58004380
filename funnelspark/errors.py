"""Exceptions for expected job failures."""


class JobError(Exception):
    """Base class for this package's exceptions."""


class SettingsError(JobError):
    """A required setting is missing or conflicts with another."""


class TableError(JobError):
    """A table is missing or unexpectedly already exists."""


class SchemaError(JobError):
    """Column names or types do not match the expected schema."""


class DataQualityError(JobError):
    """The data violates a constraint that the job depends on."""


class LoadModifiedError(DataQualityError):
    """Rows were added to a load after it was ingested into the table at `path`."""

    def __init__(self, loads: list[str], path: str):
        super().__init__(
            f"load {', '.join(loads)} has grown; {path} needs a full refresh"
        )
        self.path = path


class BuildError(JobError):
    """At least one model in a build failed."""
