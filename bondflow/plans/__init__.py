"""End-to-end stages: enrichment, deal building and publishing, each resumable."""
