"""Batch jobs that update a warehouse. Each can be interrupted at any point and safely rerun."""
