"""Standalone scripts that jobs run as external commands. They use the standard library only."""
