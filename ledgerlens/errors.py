"""Business error codes used in ``error_code`` columns and for rejected requests."""

from enum import IntEnum


class ErrorCode(IntEnum):
    BONUS_OUT_OF_RANGE = -20001
    SALARY_NOT_POSITIVE = -20002
    BONUS_NOT_WHOLE = -20003
    ID_TAKEN = -20004
    NAME_TAKEN = -20005
    TIME_AND_OFFSET_GIVEN = -20006
    NO_TIME_OR_OFFSET = -20007


class InvalidRequestError(ValueError):
    """Raised when a job's arguments violate a business rule."""

    def __init__(self, code: ErrorCode, reason: str):
        super().__init__(f"{code.value}: {reason}")
        self.code = code
