"""Resumable multi-step pipelines that orchestrate other jobs."""
