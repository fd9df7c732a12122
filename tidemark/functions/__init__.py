"""Scalar column expressions shared by the jobs: time handling and text handling."""
