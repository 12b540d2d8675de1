"""Reading from and writing to the world outside the warehouse: files, APIs, databases, the catalog."""
