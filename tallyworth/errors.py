"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """Base class for job failures. The message explains the cause."""


class TableExistsError(JobError):
    """The target table already exists and no refresh was requested."""


class RulesChangedError(JobError):
    """The current rules differ from those used to build a stored table or model."""


class SourceChangedError(JobError):
    """A stored table cannot be updated because the raw lines it was built from have changed."""


class NotPublishedError(JobError):
    """Nothing has been published at a location, or it has been dropped."""


class ConcurrentWriteError(JobError):
    """Another job published to a location while this one was writing to it."""


class UnreadableDateError(JobError):
    """An invoice date could not be parsed in strict mode."""


class RefusedFileError(JobError):
    """A file loaded in strict mode contains a malformed record."""


class NoTrainingRowsError(JobError):
    """The training set is empty."""


class NotConvergedError(JobError):
    """Model fitting did not converge."""


class StageError(JobError):
    """A job stage failed, and the remaining stages were skipped."""

    def __init__(self, stage: str, cause: Exception) -> None:
        without_java_frames = "\n".join(
            line for line in str(cause).splitlines() if not line.startswith("\t")
        )
        super().__init__(f"stage '{stage}' failed: {without_java_frames}")
        self.stage = stage
