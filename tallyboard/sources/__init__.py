"""Readers and writers: declared schemas, aliases, whole files, manifests, CSV."""
