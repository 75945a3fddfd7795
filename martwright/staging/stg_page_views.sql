-- Day, address and traffic source of every page view.
SELECT date, page_location, source, medium FROM unpacked_web_events WHERE event_name = 'page_view'
