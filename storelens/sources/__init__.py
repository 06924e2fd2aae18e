"""Inputs and outputs: schemas, datasets, lookups, saved API and web pages, ingest and writes."""
