"""Exceptions raised for data validation and storage failures."""


class LedgerwingError(Exception):
    """Base class for all errors raised by this library."""


class SchemaMismatchError(LedgerwingError):
    """A stored table is missing a declared column or has a different type for it."""


class KeyViolationError(LedgerwingError):
    """A strict audit found a primary or foreign key violation."""


class InvalidClockTimeError(LedgerwingError):
    """A job in strict mode found an HHMM value that is not a valid time of day."""


class StorageError(LedgerwingError):
    """A storage location cannot be used without putting existing data at risk."""
