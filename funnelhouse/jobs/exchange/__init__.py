"""Jobs for user file uploads and on-demand exports."""
