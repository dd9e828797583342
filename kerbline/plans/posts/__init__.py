"""Jobs for Q&A site posts and their language tags."""
