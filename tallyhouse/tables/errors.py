"""Exceptions raised by table operations."""


class TableError(Exception):
    """A table operation was rejected before making any changes."""


class TableNotFoundError(TableError):
    """The table does not exist and its creation was not requested."""


class SchemaMismatchError(TableError):
    """Columns, data types or layouts do not match."""


class PartitionFilterRequiredError(TableError):
    """The table requires a filter on its partitioning column, but the read did not provide one."""


class DestinationError(TableError):
    """The copy destination is also a source, or is not empty."""
