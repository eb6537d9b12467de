"""Output sinks: catalog tables, merge tables, named files and load reports."""
