"""Jobs for the smaller feeds: activity suggestions, market series, model scores and task runs."""
