"""Reading and writing the store tables and request logs."""

from tillflow.sources.store import Store, empty_store, load_store, read_log, read_table, save_store

__all__ = ["Store", "empty_store", "load_store", "read_log", "read_table", "save_store"]
