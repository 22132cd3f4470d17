"""Generic DataFrame transformations that do not depend on any particular table."""
