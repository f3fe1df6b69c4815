"""Read, validate and flatten inputs: JSON chunks and indexes, requests, feeds and holidays."""
