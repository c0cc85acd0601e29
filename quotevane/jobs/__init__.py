"""Restartable batch jobs that read and write stored tables."""
