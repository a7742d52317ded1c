-- uses: timed_web_rows
SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) AS event_window,
    time_bucket(INTERVAL 10 SECOND, received_at) AS arrival_window,
    -- The watched paths and the names of scanning tools.
    path IN (
        '/.env', '/.git/config', '/admin/', '/backup.sql', '/config.php', '/etc/passwd', '/login', '/phpmyadmin/',
        '/wp-admin/', '/wp-login.php'
    ) AS watched_path,
    [
        name FOR name IN ['dirbuster', 'gobuster', 'masscan', 'nikto', 'nmap', 'sqlmap', 'wfuzz', 'zgrab']
        IF contains(lower(ua), name)
    ] AS scanners
FROM timed_web_rows
WHERE ip IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL AND status IS NOT NULL
