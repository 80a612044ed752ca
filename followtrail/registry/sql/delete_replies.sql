-- The reply to each delete request.
-- uses: delete_outcomes
SELECT request_id, username, if(outcome = 'deleted', 200, 404) AS http_status,
    if(outcome = 'deleted', 'message', 'detail') AS reply_key,
    'Account ''' || username || ''' ' || if(outcome = 'deleted',
        'and all associated profile data deleted successfully', 'not found') AS reply_text
FROM delete_outcomes
