"""Storage for published outputs, and for checkpoints and scratch data in the shared folder."""
