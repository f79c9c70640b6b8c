"""Readers and writers for data directories, catalog tables, export formats, log trees and batch tables."""
