"""Batch jobs that combine sources and operators to keep the warehouse up to date."""
