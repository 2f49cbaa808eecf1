"""Data sources and sinks: catalog tables, file formats, text layouts, loads and exports."""
