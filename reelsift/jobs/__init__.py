"""Restartable batch jobs that read and write the tables of a ``Store``."""
