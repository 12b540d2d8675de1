"""Jobs for users and their posts: staging, marts, address history, profiles and privacy."""
