"""Readers and writers: raw text lines in, labelled corpora and reports out."""
